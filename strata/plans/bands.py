"""Band records read from landed files: one current record per band, and the
bands, active bands and fans of each style."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.schemas import BAND_FIELDS


def current_bands(band_rows: DataFrame) -> DataFrame:
    """The current record of each band, a distinct pair of name and founding year.

    Records of later files win, then those with more fans (no number losing), then
    the greater split and style; missing values read as the text 'None'.
    """
    text = {c: F.coalesce(c, F.lit("None")) for c in BAND_FIELDS}
    fans = F.when(text["fans"].rlike(r"^[0-9]{1,18}\z"), text["fans"].cast("long"))
    record = F.struct("file_path", fans.alias("n_fans"), *(text[c].alias(c) for c in ("split", "style", "fans", "origin")))
    newest = band_rows.groupBy(text["band_name"].alias("band_name"), text["formed"].alias("formed")).agg(F.max(record).alias("r"))
    return newest.select("band_name", "formed", "r.*")


def style_report(bands: DataFrame) -> DataFrame:
    """Per style: its bands, those still active (a split of '-') and their fans.

    A band's styles are separated by commas; one named twice counts once.
    """
    named = F.array_distinct(F.transform(F.split("style", ","), lambda s: F.trim(s)))
    styles = bands.select(F.explode(named).alias("style"), "split", "n_fans").where("style not in ('', 'None')")
    fans = F.sum(F.coalesce("n_fans", F.lit(0)).cast("decimal(18,0)"))
    return styles.groupBy("style").agg(
        F.count("*").alias("bands"), F.count_if(F.col("split") == "-").alias("active_bands"), fans.cast("decimal(38,0)").alias("total_fans")
    )
