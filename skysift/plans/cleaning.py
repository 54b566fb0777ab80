"""Cleaning jobs over the text catalog, and the model feature table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skysift.operators import cleaning as cl
from skysift.operators.features import feature_vector
from skysift.plans.catalog import match_and_label
from skysift.plans.common import materialize, write_csv_observed
from skysift.schema import CATALOG_COLUMNS, UNCERTAIN, catalog_schema
from skysift.functions.values import token_to_double, token_to_long
from skysift.sources.catalog import parse_catalog_tokens as parse_tokens
from skysift.sources.tables import read_table

log = logging.getLogger("skysift")


def _text(spark, folder):
    return read_table(spark, folder, "catalog_text", CATALOG_COLUMNS)


def parse_catalog_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalog values beside their raw tokens, from one read."""
    return parse_tokens(_text(spark, folder))


def repair_decimal_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell the value-based decimal repair changes."""
    return cl.repair_values_changes(parse_catalog_tokens(spark, folder))


def repair_decimal_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell the token-based decimal repair changes."""
    return cl.repair_tokens_changes(parse_catalog_tokens(spark, folder))


def precision_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Most common written decimal count and drop threshold per checked column."""
    return cl.precision_profile(_text(spark, folder))


def _thresholds(spark, folder) -> dict[str, int | None]:
    # Thirteen rows: one per checked column.
    return {r["column"]: r["threshold"] for r in precision_profile(spark, folder).collect()}


def precision_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Text catalog rows whose checked tokens all carry enough decimals."""
    return _text(spark, folder).where(cl.precision_keep(_thresholds(spark, folder))).select(*CATALOG_COLUMNS)


def sentinel_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Spectra whose velocity dispersion is the sentinel 0 or below 1000 km/s."""
    spec = read_table(spark, folder, "spec_obj").select("specobjid", "velDisp")
    return spec.where(cl.sentinel_keep(F.col("velDisp")))


def repaired_with_flags(text: DataFrame, precision_ok) -> DataFrame:
    """Repairs applied, with `_precision_ok` and `_veldisp_ok` flags per row."""
    typed = [token_to_long("objid").alias("objid")]
    typed += [token_to_double(c).alias(c) for c in CATALOG_COLUMNS[1:]]
    raw = [F.col(c).cast("string").alias(f"{c}_raw") for c in CATALOG_COLUMNS[1:]]
    parsed = text.select(*typed, *raw, precision_ok.alias("_precision_ok"))
    fixed = cl.repaired(parsed)
    return fixed.withColumn("_veldisp_ok", cl.sentinel_keep(F.col("velDisp")))


def cleaned_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the cleaned catalog (lazy, not written)."""
    staged = repaired_with_flags(_text(spark, folder), cl.precision_keep(_thresholds(spark, folder)))
    return staged.where(F.col("_precision_ok") & F.col("_veldisp_ok")).select(*CATALOG_COLUMNS)


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Repair lost decimals, drop low-precision rows and impossible dispersions, and write.

    The cleaned catalog goes to a new folder as CSV; cells repaired and
    rows dropped at each step are counted in the same pass.
    """
    staged = repaired_with_flags(_text(spark, folder), cl.precision_keep(_thresholds(spark, folder)))
    obs = Observation("cleaning")
    staged = staged.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.sum("_repaired_cells").alias("cells_repaired"),
        F.count_if(~F.col("_precision_ok")).alias("precision_dropped"),
        F.count_if(F.col("_precision_ok") & ~F.col("_veldisp_ok")).alias("veldisp_dropped"))
    kept = staged.where(F.col("_precision_ok") & F.col("_veldisp_ok")).select(*CATALOG_COLUMNS)
    out, _, _ = write_csv_observed(spark, kept, "clean_catalog", catalog_schema(), [])
    log.info("cleaning counts: %s", obs.get)
    return out


def feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete feature rows of the cleaned catalog (lazy)."""
    return labelled_features(spark, folder).where("complete").drop("complete")


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows matched to votes, labelled and turned into features, with a flag for complete ones (lazy)."""
    votes = read_table(spark, folder, "zoo_votes")
    # Stored once: the match reads positions, the output every column.
    cleaned = materialize(spark, cleaned_rows(spark, folder), "cleaned_rows")
    labelled = match_and_label(cleaned, votes, ["objid", "ra", "dec"])
    return feature_vector(labelled.where(F.col("morph_class") != UNCERTAIN))


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 15-feature table the models read, stored with labels and ids.

    Rows are the cleaned catalog matched to votes within one arcsecond,
    labelled, Uncertain and incomplete rows dropped. The table is written
    as Parquet and the stored copy is returned.
    """
    from skysift.schema import CLASSES
    obs = Observation("features")
    rows = labelled_features(spark, folder).observe(
        obs, F.count_if("complete").alias("rows"), F.count_if(~F.col("complete")).alias("incomplete"),
        *[F.count_if(F.col("complete") & (F.col("morph_class") == c)).alias(c) for c in CLASSES + ["Lenticular"]])
    stored = materialize(spark, rows.where("complete").drop("complete"), "feature_table")
    counts = obs.get
    log.info("feature table: %s rows x 15 features, %s incomplete rows dropped; classes after cleaning %s",
             counts.get("rows"), counts.get("incomplete"),
             {c: counts.get(c) for c in CLASSES + ["Lenticular"]})
    return stored


def stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts entering and leaving each stage of catalog building and cleaning."""
    from skysift.plans.catalog import labelled_rows, stored_targets
    from skysift.operators.crossmatch import nearest_within
    from skysift.sources.votes import read_votes
    photo = read_table(spark, folder, "photo_obj")
    spec = read_table(spark, folder, "spec_obj")
    votes = read_table(spark, folder, "zoo_votes")
    targets = stored_targets(spark, folder)
    v = read_votes(votes)
    matched = targets.join(nearest_within(targets.select("objid", "ra", "dec"), v, ["objid"], "gz2_objid", 1.0,
                                          ("ra", "dec"), ("gz2_ra", "gz2_dec")).select("objid"), "objid")
    labelled = labelled_rows(spark, folder).where(F.col("morph_class") != UNCERTAIN)
    staged = repaired_with_flags(_text(spark, folder), cl.precision_keep(_thresholds(spark, folder)))
    text_counts = staged.agg(
        F.count(F.lit(1)).alias("text_rows"), F.sum("_repaired_cells").alias("cells_repaired"),
        F.count_if(~F.col("_precision_ok")).alias("precision_dropped"),
        F.count_if(F.col("_precision_ok") & ~F.col("_veldisp_ok")).alias("veldisp_dropped"),
        F.count_if(F.col("_precision_ok") & F.col("_veldisp_ok")).alias("cleaned"))

    def one(name, df):
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), F.col("n").cast("bigint"))

    parts = [one("photo_rows", photo), one("spec_rows", spec), one("vote_rows", votes),
             one("targets", targets), one("matched", matched), one("labelled", labelled)]
    # matched minus labelled, as one aggregate over both row sets
    signed = matched.select(F.lit(1).alias("w")).unionByName(labelled.select(F.lit(-1).alias("w")))
    parts.append(signed.agg(F.sum("w").alias("n")).select(
        F.lit("uncertain_dropped").alias("stage"), F.col("n").cast("bigint")))
    parts.append(text_counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("stage"), F.col(c).cast("bigint").alias("n"))
        for c in ("text_rows", "cells_repaired", "precision_dropped", "veldisp_dropped", "cleaned")])).alias("_s")
    ).select("_s.stage", "_s.n"))
    parts.append(one("features", feature_rows(spark, folder)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) stating what the cleaning jobs return, over
# views named after the input tables. Tests compare the jobs with them.

def _num(c: str) -> str:
    v = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return f"(CASE WHEN isnan({v}) THEN NULL ELSE {v} END)"


def _decimals(c: str) -> str:
    return (f"coalesce(length(regexp_extract(regexp_split_to_array(trim({c}), '[eE]')[1], '\\.(.*)$', 1)), 0)")


PARSED_SQL = ("SELECT TRY_CAST(trim(objid) AS BIGINT) AS objid, "
              + ", ".join(f"{_num(c)} AS {c}" for c in CATALOG_COLUMNS[1:]) + ", "
              + ", ".join(f"{c} AS {c}_raw" for c in CATALOG_COLUMNS[1:]) + " FROM catalog_text")

PARSE_CATALOG_TOKENS_SQL = PARSED_SQL


def _value_fix(c: str, lo: float, hi: float, v: str | None = None) -> str:
    v = v or c
    return (f"CASE WHEN {v} IS NOT NULL AND {v} = floor({v}) AND {v} > {hi} AND {v} / 1000 >= {lo} "
            f"AND {v} / 1000 <= {hi} THEN {v} / 1000 ELSE {v} END")


def _token_fix(c: str, lo: float, hi: float, v: str | None = None) -> str:
    v = v or c
    return (f"CASE WHEN {v} IS NOT NULL AND {c}_raw IS NOT NULL AND NOT contains({c}_raw, '.') "
            f"AND {v} / 1000 >= {lo} AND {v} / 1000 <= {hi} THEN {v} / 1000 ELSE {v} END")


def _changes_sql(fix) -> str:
    parts = [f"SELECT objid, '{c}' AS \"column\", {c}_raw AS token, {c} AS old_value, {fix(c, lo, hi)} AS new_value "
             f"FROM parsed" for c, (lo, hi) in cl.REPAIR_RANGES.items()]
    return ("WITH parsed AS (" + PARSED_SQL + ") SELECT * FROM (" + " UNION ALL ".join(parts)
            + ") WHERE old_value <> new_value")


REPAIR_DECIMAL_VALUES_SQL = _changes_sql(_value_fix)
REPAIR_DECIMAL_TOKENS_SQL = _changes_sql(_token_fix)

PROFILE_CTE = """
dec AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_decimals(c)} AS d FROM catalog_text" for c in cl.PRECISION_COLUMNS) + """),
modes AS (
  SELECT "column", d AS mode FROM (SELECT "column", d, count(*) AS n FROM dec GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY "column" ORDER BY n DESC, d) = 1),
profile AS (
  SELECT "column", CAST(mode AS INTEGER) AS mode,
         CAST(CASE WHEN mode >= 3 THEN greatest(2, mode - 2) END AS INTEGER) AS threshold FROM modes)
"""

PRECISION_PROFILE_SQL = "WITH " + PROFILE_CTE + "SELECT * FROM profile"


def _precision_ok_sql(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return " AND ".join(
        f"({_decimals(p + c)} >= coalesce((SELECT threshold FROM profile WHERE \"column\" = '{c}'), 0))"
        for c in cl.PRECISION_COLUMNS)


PRECISION_FILTER_SQL = "WITH " + PROFILE_CTE + "SELECT * FROM catalog_text WHERE " + _precision_ok_sql()

SENTINEL_RANGE_FILTER_SQL = """
SELECT specobjid, velDisp FROM spec_obj
WHERE velDisp IS NOT NULL AND NOT isnan(velDisp) AND (velDisp = 0 OR velDisp < 1000)
"""

_TWICE = {c: _token_fix(c, lo, hi, "(" + _value_fix(c, lo, hi) + ")") for c, (lo, hi) in cl.REPAIR_RANGES.items()}

CLEANED_CTE = PROFILE_CTE + """,
text_ok AS (SELECT *, """ + _precision_ok_sql() + """ AS precision_ok FROM catalog_text),
parsed AS (SELECT TRY_CAST(trim(objid) AS BIGINT) AS objid, """ + ", ".join(
    f"{_num(c)} AS {c}" for c in CATALOG_COLUMNS[1:]) + ", " + ", ".join(
    f"{c} AS {c}_raw" for c in CATALOG_COLUMNS[1:]) + """, precision_ok FROM text_ok),
repaired AS (SELECT objid, """ + ", ".join(
    _TWICE.get(c, c) + f" AS {c}" for c in CATALOG_COLUMNS[1:]) + """, precision_ok FROM parsed),
cleaned AS (
  SELECT """ + ", ".join(CATALOG_COLUMNS) + """ FROM repaired
  WHERE precision_ok AND velDisp IS NOT NULL AND (velDisp = 0 OR velDisp < 1000))
"""

CLEAN_CATALOG_SQL = "WITH " + CLEANED_CTE + "SELECT * FROM cleaned"


def _feature_table_cte() -> str:
    from skysift.plans.catalog import HAVERSINE_DEG, VOTE_RULE
    feats = ["u", "g", "r", "i", "z", "u_g", "g_r", "r_i", "i_z", "redshift", "velDisp", "concentration",
             "deVAB_r", "expAB_r", "fracDeV_r"]
    complete = " AND ".join(f"{f} IS NOT NULL" for f in feats)
    return CLEANED_CTE + """,
v AS (SELECT DISTINCT * FROM zoo_votes),
pos AS (SELECT DISTINCT objid, ra, dec FROM cleaned WHERE ra IS NOT NULL AND dec IS NOT NULL),
pairs AS (
  SELECT p.objid, p.ra, p.dec, v.dr7objid,
         """ + HAVERSINE_DEG.format(d1="p.dec", d2="v.dec", r1="p.ra", r2="v.ra") + """ * 3600 AS sep
  FROM pos p JOIN v ON abs(v.dec - p.dec) < 2.0 / 3600),
best AS (
  SELECT objid, ra, dec, dr7objid FROM pairs WHERE sep <= 1.0
  QUALIFY row_number() OVER (PARTITION BY objid, ra, dec ORDER BY sep, dr7objid) = 1),
lab AS (
  SELECT c.*, """ + VOTE_RULE + """ AS morph_class
  FROM cleaned c JOIN best b ON b.objid = c.objid AND b.ra = c.ra AND b.dec = c.dec
  JOIN v ON v.dr7objid = b.dr7objid),
wide AS (
  SELECT *, u - g AS u_g, g - r AS g_r, r - i AS r_i, i - z AS i_z,
         CASE WHEN petroR50_r = 0 THEN NULL ELSE petroR90_r / petroR50_r END AS concentration
  FROM lab WHERE morph_class <> 'Uncertain'),
features AS (
  SELECT objid, morph_class, [""" + ", ".join(f"CAST({f} AS FLOAT)" for f in feats) + """] AS features
  FROM wide WHERE """ + complete + """)
"""


FEATURE_TABLE_CTE = _feature_table_cte()
BUILD_FEATURE_TABLE_SQL = "WITH " + FEATURE_TABLE_CTE + "SELECT * FROM features"


def _stage_audit_sql() -> str:
    from skysift.plans.catalog import LABELLED_ROWS_CTE, SURVEY_TARGETS_SQL
    changed = " + ".join(
        f"(CASE WHEN ({_TWICE[c]}) IS DISTINCT FROM {c} THEN 1 ELSE 0 END)" for c in cl.REPAIR_RANGES)
    ok_veldisp = "(velDisp IS NOT NULL AND (velDisp = 0 OR velDisp < 1000))"
    return f"""
SELECT 'photo_rows' AS stage, (SELECT count(*) FROM photo_obj) AS n
UNION ALL SELECT 'spec_rows', (SELECT count(*) FROM spec_obj)
UNION ALL SELECT 'vote_rows', (SELECT count(*) FROM zoo_votes)
UNION ALL SELECT 'targets', (SELECT count(*) FROM ({SURVEY_TARGETS_SQL}))
UNION ALL SELECT 'matched', (WITH {LABELLED_ROWS_CTE} SELECT count(*) FROM labelled)
UNION ALL SELECT 'labelled', (WITH {LABELLED_ROWS_CTE} SELECT count(*) FROM catalog)
UNION ALL SELECT 'uncertain_dropped', (WITH {LABELLED_ROWS_CTE} SELECT count(*) FILTER (WHERE morph_class = 'Uncertain') FROM labelled)
UNION ALL SELECT 'text_rows', (SELECT count(*) FROM catalog_text)
UNION ALL SELECT 'cells_repaired', (WITH {CLEANED_CTE} SELECT CAST(sum({changed}) AS BIGINT) FROM parsed)
UNION ALL SELECT 'precision_dropped', (WITH {CLEANED_CTE} SELECT count(*) FILTER (WHERE NOT precision_ok) FROM text_ok)
UNION ALL SELECT 'veldisp_dropped', (WITH {CLEANED_CTE} SELECT count(*) FILTER (WHERE precision_ok AND NOT coalesce({ok_veldisp}, false)) FROM repaired)
UNION ALL SELECT 'cleaned', (WITH {CLEANED_CTE} SELECT count(*) FROM cleaned)
UNION ALL SELECT 'features', (WITH {FEATURE_TABLE_CTE} SELECT count(*) FROM features)
"""


STAGE_AUDIT_SQL = _stage_audit_sql()
