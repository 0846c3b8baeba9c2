"""Page text and tool calls; pages and calls are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest

from courtside.llm.page_text import expression, extract_text, host_wrappers, infer_wrapper, main_region, page_text
from courtside.llm.tool_calls import call_steps, check_schema, fits, link_tool_calls

PAGE = """<html><head><title>{t}</title><style>p {{}}</style></head><body><div class="menu"><a>Home</a></div>
<div class="c1"><h2>{t}</h2>{body}</div><div class="comments"><p>Reader says so</p></div><div>Fixed words</div></body></html>"""


def test_main_region_without_naming_elements(spark):
    bodies = ["<p>First &amp; <b>bold</b>\n text</p><p>Second</p>", "<p>Only one, but of some length</p>", "<p>x<br>y</p><ul><li>item</li></ul>"]
    rows = [(i, f"https://a.example/{i}", PAGE.format(t=f"Title {i}", body=b)) for i, b in enumerate(bodies)]
    rows += [(3, None, None), (4, "https://a.example/4", ""), (5, "https://b.example/", "<p>Alone<p>here")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(pages, host_wrappers(pages)).collect()}
    assert found == {
        0: "Title 0\n\nFirst & bold text\n\nSecond", 1: "Title 1\n\nOnly one, but of some length", 2: "Title 2\n\nx y\n\nitem",
        3: "", 4: "", 5: "Alone\n\nhere",
    }
    assert extract_text(pages.limit(0), host_wrappers(pages.limit(0))).count() == 0


def test_text_beside_long_lists_tables_and_sections_is_kept():
    for around in ("article", "div"):
        for inner in ("<ul><li>{}</li></ul>", "<table><tr><td>{}</td></tr></table>", "<section><p>{}</p></section>", "<div><p>{}</p></div>"):
            pages = [
                f"<body><div class='menu'>Home</div><{around} class='c1'><h1>Title {i}</h1>" + "".join(f"<p>{i} {k} {'short ' * 9}</p>" for k in range(30))
                + inner.format(f"{i} " + "long " * 900) + f"</{around}><div>Fixed words</div></body>"
                for i in range(3)
            ]
            for region in (main_region(infer_wrapper(pages)), None):
                text = page_text(pages[1], region)
                assert text.startswith("Title 1\n\n1 0 short") and "1 29 short" in text and "1 long" in text and "Home" not in text
            assert "Fixed" not in page_text(pages[1], main_region(infer_wrapper(pages)))


def test_nothing_is_lost_to_names_and_self_closing_elements():
    page = "<article><p>a</p><svg width=1/><p>b</p><svg><text>drawn</text></svg><section class='ad-free notice-of-death'>c</section><div class='ad-box'>buy</div></article>"
    assert page_text(page, None) == "a\n\nb\n\nc"
    for name, part in {"comment-list": False, "site-nav": False, "sidebar left": False, "share2": False, "addition": True, "commented": True, "menu-of-the-day": True}.items():
        assert page_text(f"<body><p>text</p><div class='{name}'>more</div></body>", None) == "text" + "\n\nmore" * part


def test_rare_templates_and_fixed_texts(spark):
    """One host with many news pages, one review in another template with a teaser where news have their text, and one huge page."""
    news = "<body><div class='nav'>Home</div><div class='story'><span>Written by</span><h1>News {i}</h1><p>Text {i} of the news.</p><h4>Share your view</h4></div></body>"
    review = "<body><div class='story'><p>Look here</p></div><div class='review'><h1>Review</h1>" + "<p>A long text on a film.</p>" * 9 + "</div></body>"
    rows = [(i, "https://a.example/x", news.format(i=i)) for i in range(300)] + [(300, "https://a.example/x", review)]
    rows += [(301, "https://a.example/x", news.format(i=7) + "<p>huge</p>" * 30_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    wrappers = host_wrappers(pages).collect()
    assert len(wrappers) == 2
    found = {r.page_id: r.text for r in extract_text(pages, host_wrappers(pages)).collect()}
    assert all(found[i] == f"News {i}\n\nText {i} of the news." for i in range(300))
    assert found[300].count("A long text on a film.") == 9
    assert "Text 7" in found[301] and found[301].count("huge") == 30_000


def test_wrapper_expression():
    pages = ["<ul><li>a</li><li>b</li></ul><p>same</p>", "<ul><li>c</li></ul><p>same</p><h2>new</h2>"]
    assert expression(infer_wrapper(pages)) == "<ul><li>+#+</li>+</ul><p>same</p><h2>?new?</h2>?"


CALLS = "conv_id long, turn long, call_id string, name string, arguments string"
RESULTS = "conv_id long, turn long, call_id string, content string"


def test_tool_calls(spark):
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}, "b": {"type": ["string", "null"]}}}}
    calls = [
        (1, 1, "x", "add", '{"b": "$call:y", "a": 1}'), (1, 2, "y", "add", '{"a": 2}'), (1, 3, "z", "add", '{"a": "no"}'),
        (1, 4, "u", "other", "{}"), (1, 5, "c", "add", '{"a": 1, "b": "$call:c"}'), (1, 6, "n", "add", '{"a": 1}'),
        (1, 7, "y", "add", '{"a": 9, "b": null}'), (1, 8, "j", "add", "{"), (None, 1, None, "add", None), (1, 9, None, "add", '{"a": 1}'),
        (None, 1, "x", "add", '{"a": 5}'), (1, 9, "m", "add", '{"a": 1, "b": "$call:absent"}'),
    ]
    results = [(1, 9 + n, i, f"done {n}") for n, i in enumerate("xyyzucj")] + [(2, 1, "x", "alone"), (-1, 1, "x", "other"), (None, 3, None, "lost")]
    linked = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), schemas).collect()
    found = {(r.conv_id, r.call_id, r.nth): r for r in linked if r.call_id}
    assert {key: (r.status, r.step) for key, r in found.items()} == {
        (1, "x", 1): ("linked", 1), (1, "y", 1): ("linked", 0), (1, "y", 2): ("linked", 0), (1, "z", 1): ("bad_arguments", 0),
        (1, "u", 1): ("unknown_tool", 0), (1, "c", 1): ("not_ordered", None), (1, "n", 1): ("no_result", 0), (1, "j", 1): ("bad_arguments", 0),
        (1, "m", 1): ("not_ordered", None), (2, "x", 1): ("no_call", None), (-1, "x", 1): ("no_call", None), (None, "x", 1): ("no_result", 0),
    }
    assert found[1, "x", 1].line == '{"arguments":{"a":1,"b":"$call:y"},"id":"x","name":"add","result":"done 0","step":1}'
    lines = [json.loads(found[1, "y", nth].line) for nth in (1, 2)]
    assert [(line["arguments"]["a"], line["result"]) for line in lines] == [(2, "done 1"), (9, "done 2")]
    assert sorted(r.status for r in linked if not r.call_id) == ["bad_arguments", "no_call", "no_result"]
    assert link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), schemas).count() == 0


def test_steps_equal_plain_ones(spark):
    rng = random.Random(5)
    needs = {f"a{i}": [f"a{i - 1}"] * (i > 0) for i in range(1000)}  # a chain
    needs |= {f"b{i}": rng.sample([f"b{j}" for j in range(i)], min(i, rng.choice((0, 1, 1, 1, 2, 3)))) for i in range(60)}
    needs |= {"c0": ["c2"], "c1": ["c0"], "c2": ["c1"], "d": ["c1"], "e": ["a9", "d"], "f": ["a999", "b59", "a5"], "g": ["f"]}
    want = {}
    for _ in needs:
        new = {c: max((want[n] + 1 for n in own), default=0) for c, own in needs.items() if c not in want and all(n in want for n in own)}
        want |= new
        if not new:
            break
    rows = [("1", call, 1, json.dumps([f"$call:{n}" for n in own])) for call, own in needs.items()]
    steps = call_steps(spark.createDataFrame(rows, "chat string, call_id string, nth int, arguments string")).collect()
    assert len(steps) == len(want)
    assert {r.call_id: r.step for r in steps} == want


def test_schema_rules():
    assert fits({"a": 1.0}, {"properties": {"a": {"type": "integer", "exclusiveMinimum": 0}}, "additionalProperties": False})
    assert not fits({"b": 1}, {"properties": {}, "additionalProperties": False})
    assert not fits("ab", {"type": ["string", "null"], "pattern": "^b"})
    assert not fits(True, {"enum": [1, 2]})
    assert not fits([1, 2], {"maxItems": 1})
    with pytest.raises(ValueError, match="anyOf"):
        check_schema({"properties": {"a": {"anyOf": []}}})
