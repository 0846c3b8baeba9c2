"""The typed player dimension and name keys on hand-made rows. The players
are made up for the test."""

from __future__ import annotations

from courtside.functions import minutes_to_seconds
from courtside.operators.players import namesakes, players_clean
from courtside.sources.tables import PLAYERS


def test_players_clean_parses_text_fields(spark):
    rows = [
        (1, " Ana ", "Young ", "G-F", "6-8", " 210 ", "23", None, "X", 2019, 1, 5, 14),
        (2, None, "Solo", "C", "7", "n/a", "N/A", None, None, None, None, None, None),
        (3, None, None, "", "6-", "", "", None, None, None, None, None, 3),
        (4, "Bo", None, "X", "5-11", "180.5", "07", None, None, None, None, None, None),
    ]
    got = {r["player_id"]: r for r in players_clean(spark.createDataFrame(rows, PLAYERS)).collect()}
    assert (got[1]["display_name"], got[1]["height_inches"], got[1]["weight_lbs"], got[1]["jersey"],
            got[1]["position_group"]) == ("Ana Young", 80, 210, 23, "G")
    assert (got[2]["display_name"], got[2]["height_inches"], got[2]["weight_lbs"], got[2]["jersey"],
            got[2]["position_group"]) == ("Solo", None, None, None, "C")
    assert (got[3]["display_name"], got[3]["height_inches"], got[3]["position_group"]) == (None, None, None)
    assert (got[4]["display_name"], got[4]["height_inches"], got[4]["weight_lbs"], got[4]["jersey"],
            got[4]["position_group"]) == ("Bo", 71, None, 7, None)


def test_namesakes_ignore_case_padding_and_accent_form(spark):
    rows = [
        (1, "José", "Pérez", None, None, None, None, None, None, None, None, None, None),
        (2, " josé", "PÉREZ ", None, None, None, None, None, None, None, None, None, None),
        (3, "Jose", "Perez", None, None, None, None, None, None, None, None, None, None),
        (4, "José", "Pérez", None, None, None, None, None, None, None, None, None, None),
        # Decomposed accents: "e" followed by a combining acute accent.
        (5, "Jose\u0301", "Pe\u0301rez", None, None, None, None, None, None, None, None, None, None),
    ]
    got = [tuple(r) for r in namesakes(spark.createDataFrame(rows, PLAYERS)).collect()]
    assert got == [("josé pérez", 4, [1, 2, 4, 5])]


def test_minutes_text(spark):
    texts = ["31:26", "12", "00", "0:00", "", None, "5:7", "ab", "1:05:00"]
    df = spark.createDataFrame([(t,) for t in texts], "m string").select(minutes_to_seconds("m").alias("s"))
    assert [r["s"] for r in df.collect()] == [1886, 720, 0, 0, None, None, None, None, None]
