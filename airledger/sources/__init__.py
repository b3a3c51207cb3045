"""Data sources and sinks: tables, web portals, CSV files and workbooks."""
