"""A small survey made up for the tests, written as the tables that the loaders read."""

from __future__ import annotations

from datetime import datetime

from cornice.sources.tables import SCHEMAS

LOOKUPS = ["column_aliases", "dataset_options", "zone_polygons"]
PROBE_COLUMNS = '"Measurement Tool (MP = Magnaprobe)",Date (yyyymmdd),"Time (hh:mm, local, MST)",Longitude,Latitude,Depth (cm)'

# path: (dataset, month of delivery, lines)
FILES = {
    "points/probes_a.csv": ("manual_depths", 5, [
        PROBE_COLUMNS, "MP,20210303,10:07,-106.5,39.0,111", "PR,20210303,23:30,-106.5,39.1,NaN"]),
    "points/probes_b.csv": ("manual_depths", 6, [PROBE_COLUMNS + ",Mood", "MP,20210303,10:07,-106.5,39.0,90,good"]),
    "points/probes_c.csv": ("manual_depths", 6, [PROBE_COLUMNS, "M2,20210304,10:07,-106.5,39.0,70"]),
    "pits/FS_PITS_COSPN1_20210111_density_v01.csv": ("iop_pits", 5, [
        "# Location,Silver Plateau", "# PitID,COSPN1_20210111", "# Date/Local Time,2021-01-11T10:25",
        "# Latitude,39.1", "# Longitude,-108.2", "# Surveyors,A. Stone", "# Sky,\"\"\"Blue\"\" mostly\"",
        "# Top (cm),Bottom (cm),Density A (kg/m3),Density B (kg/m3)", "30,20,178.6,-9999", "20,10,200,210"]),
    "pits/FS_PITS_COSPN1_20210111_siteDetails_v01.csv": ("iop_pits", 7, [
        "# Location,Elsewhere", "# PitID,COSPN1_20210111", "# Date/Local Time,2021-01-11T10:30", "# Slope (deg),12",
        "# Surveyors,B. Flint"]),
    "pits/FS_PITS_COSPN2_20210112_density_v01.csv": ("iop_pits", 6, [
        "# Location,Silver Plateau", "# PitID,COSPN2_20210112", "# Top (cm),Bottom (cm),Density A (kg/m3)", "30,20,150"]),
}


def write_survey(spark, folder: str, lookups: str, files: dict = FILES) -> str:
    """Write the files' listing and lines, with the lookup tables of another folder; file ids count from 1 in path order."""
    listed, lines = [], []
    for file_id, (path, (dataset, month, text)) in enumerate(sorted(files.items()), 1):
        listed.append((file_id, path, datetime(2021, month, 15), dataset, 100))
        lines += [(file_id, number, line) for number, line in enumerate(text, 1)]
    for name, rows in (("survey_files", listed), ("file_lines", lines)):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    for name in LOOKUPS:
        spark.read.parquet(f"{lookups}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
