"""Sources and sinks: landed tables, JSON and CSV files, API response pages."""
