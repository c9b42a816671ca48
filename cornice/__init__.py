"""cornice: a Spark-native warehouse for snow field-measurement data.

Raw survey files (point CSVs, snow-pit profiles, penetrometer traces, radar
annotations and grids, weather-station logs) are treated as tables of lines
and bytes.  Every job is a DataFrame transformation over the whole corpus:
no driver loop runs over files or rows, and failures are rows in a table.
"""

__all__ = ["session"]
