"""File sources and sinks: delimited text, CSV, Parquet and document stores."""
