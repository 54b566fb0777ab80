"""Catalog jobs: target selection, vote matching and labelling.

Each public function takes a session and the folder holding the input
tables, and returns the result as a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from skysift.functions.sky import ARCSEC_PER_DEG, separation_deg
from skysift.operators.crossmatch import left_cells, nearest_within, pairs_within, right_cells
from skysift.operators.features import concentration, with_colours
from skysift.operators.graph import components
from skysift.operators.labels import label_votes as label_vote_rows
from skysift.operators.labels import morph_class, with_morph_class
from skysift.operators.quantiles import exact_quantiles
from skysift.operators.selection import BRIGHT, FAINT, cone_search as cone_rows, select_targets
from skysift.plans.common import materialize, missing_metrics, write_csv_observed
from skysift.schema import (CATALOG_COLUMNS, CLASSES, DISK, LABELLED_COLUMNS, SMOOTH, SPIRAL, UNCERTAIN,
                            catalog_schema, labelled_schema)
from skysift.sources.catalog import parse_catalog_tokens, read_by_header
from skysift.sources.tables import read_table, require_rows
from skysift.sources.votes import VOTE_COLUMNS
from skysift.sources.votes import read_votes as read_vote_columns

log = logging.getLogger("skysift")

MATCH_RADIUS_ARCSEC = 1.0
#: Vote-fraction thresholds whose class counts are compared.
THRESHOLDS = [0.5, 0.6, 0.7, 0.8, 0.9]
CONE_CENTRE = (300.0, -1.0)


def _photo(spark, folder):
    return read_table(spark, folder, "photo_obj")


def _spec(spark, folder):
    return read_table(spark, folder, "spec_obj")


def survey_targets(spark: SparkSession, folder: str, faint: bool = False) -> DataFrame:
    """The 21-column target catalog, not yet written (lazy)."""
    cone = (CONE_CENTRE[0], CONE_CENTRE[1], 1.0) if faint else None
    return select_targets(_photo(spark, folder), _spec(spark, folder), FAINT if faint else BRIGHT, cone)


def _write_targets(spark: SparkSession, targets: DataFrame, job: str, fail_empty: bool) -> DataFrame:
    numeric = set(CATALOG_COLUMNS[1:])
    metrics = missing_metrics(CATALOG_COLUMNS, numeric)
    metrics += [F.avg(F.col(c)).alias(f"mean_{c}") for c in ("r", "redshift")]
    out, values, path = write_csv_observed(spark, targets, job, catalog_schema(), metrics)
    if fail_empty and values.get("rows", 0) == 0:
        raise ValueError(f"no object passed the survey cuts (output at {path})")
    return out


def select_survey_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed galaxies passing the survey cuts, written as a CSV catalog.

    Object-spectrum pairs with clean photometry, r in [14, 17.77],
    redshift in [0.02, 0.25], a good fit and class GALAXY. The CSV is
    written to a new folder with row count and missing values reported
    from the same pass; an empty result fails the run.
    """
    return _write_targets(spark, survey_targets(spark, folder), "survey_targets", True)


def select_survey_targets_faint(spark: SparkSession, folder: str) -> DataFrame:
    """Faint-limit variant: r up to 19.5, any class, inside a 1-degree cone."""
    return _write_targets(spark, survey_targets(spark, folder, faint=True), "survey_targets_faint", False)


def join_photo_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Every object paired with each of its spectra, unfiltered."""
    photo = _photo(spark, folder).select("objid", "run")
    spec = _spec(spark, folder).select("specobjid", "bestobjid", "class", "zWarning", "z")
    return photo.join(spec, photo["objid"] == spec["bestobjid"]).select(
        "specobjid", "objid", "run", "class", "zWarning", "z")


def cone_search(spark: SparkSession, folder: str, ra0: float = 300.0, dec0: float = -1.0,
                radius_deg: float = 0.5) -> DataFrame:
    """Objects strictly within `radius_deg` of (ra0, dec0), with separation in arcminutes."""
    photo = _photo(spark, folder).select("objid", "ra", "dec")
    return cone_rows(photo, ra0, dec0, radius_deg)


def read_votes(spark: SparkSession, folder: str) -> DataFrame:
    """The vote catalog's eleven working columns, renamed for merging."""
    return read_vote_columns(read_table(spark, folder, "zoo_votes"))


def label_votes(spark: SparkSession, folder: str) -> DataFrame:
    """One morphology class per distinct vote object."""
    return label_vote_rows(read_table(spark, folder, "zoo_votes"))


def sky_crossmatch(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's nearest vote row within one arcsecond."""
    photo = _photo(spark, folder).select("objid", "ra", "dec")
    votes = read_table(spark, folder, "zoo_votes").select("dr7objid", "ra", "dec")
    return nearest_within(photo, votes, ["objid"], "dr7objid", MATCH_RADIUS_ARCSEC)


def match_and_label(catalog: DataFrame, votes: DataFrame, left_keys: list[str],
                    radius_arcsec: float = MATCH_RADIUS_ARCSEC) -> DataFrame:
    """Catalog rows joined to their nearest vote row and labelled (Uncertain kept).

    `votes` is the raw vote table. Matching is nearest-first: the label
    of the nearest vote row decides, even when a farther one would be
    confident. Returns the catalog columns, the renamed vote columns and
    `morph_class`.
    """
    v = read_vote_columns(votes).dropDuplicates(["gz2_objid"])
    match = nearest_within(catalog, v, left_keys, "gz2_objid", radius_arcsec,
                           ("ra", "dec"), ("gz2_ra", "gz2_dec"), [c for c in v.columns if c != "gz2_objid"])
    return with_morph_class(catalog.join(match.drop("sep_arcsec"), left_keys, "inner"))


def stored_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The survey targets written once, so matching and output read one join result."""
    return materialize(spark, survey_targets(spark, folder), "survey_targets_parquet")


def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Survey targets matched to votes and labelled, Uncertain included.

    The targets are stored first: matching reads their positions and the
    output reads all their columns, and neither repeats the join of
    objects and spectra.
    """
    targets = stored_targets(spark, folder)
    votes = read_table(spark, folder, "zoo_votes")
    return match_and_label(targets, votes, ["objid"]).select(*LABELLED_COLUMNS)


def build_labelled_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled catalog (33 columns), written as CSV.

    Survey targets are matched to their nearest vote row within one
    arcsecond, labelled by the vote rule, and Uncertain rows dropped.
    Matched, labelled and per-class counts are gathered while writing.
    """
    require_rows(_photo(spark, folder), "photo_obj")
    require_rows(_spec(spark, folder), "spec_obj")
    require_rows(read_table(spark, folder, "zoo_votes"), "zoo_votes")
    return _write_labelled(spark, labelled_rows(spark, folder), "labelled_catalog")


def _write_labelled(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Matched rows without the Uncertain ones, written as CSV, with the counts reported."""
    metrics = [F.count(F.lit(1)).alias("matched"),
               F.count_if(F.col("morph_class") != UNCERTAIN).alias("labelled")]
    metrics += [F.count_if(F.col("morph_class") == c).alias(f"class_{c}") for c in CLASSES + ["Lenticular"]]
    # Observe before the Uncertain rows are dropped, so one pass reports both.
    obs = Observation("labelling")
    kept = rows.observe(obs, *metrics).where(F.col("morph_class") != UNCERTAIN)
    out, _, _ = write_csv_observed(spark, kept, job, labelled_schema(), [])
    counts = obs.get
    log.info("labelled catalog: matched %s, labelled %s, dropped as Uncertain %s, classes %s",
             counts.get("matched"), counts.get("labelled"),
             (counts.get("matched") or 0) - (counts.get("labelled") or 0),
             {k[6:]: v for k, v in counts.items() if k.startswith("class_")})
    return out


def label_catalog_files(spark: SparkSession, catalog_path: str, votes_path: str) -> DataFrame:
    """A catalog of one's own labelled by a vote catalog, both given as CSV files with a header row.

    Each path names a file, a folder of files or a pattern. Columns are found
    by the names in each file's own header, so their order may differ from
    file to file and further columns do no harm; a needed one that is missing
    is an error, as is a path without files. Every catalog row is matched to
    its nearest vote row within one arcsecond and labelled; those without a
    match or a confident label are dropped. The labelled catalog is written as
    CSV, and what was matched, labelled and dropped is reported.
    """
    catalog = parse_catalog_tokens(read_by_header(spark, catalog_path, CATALOG_COLUMNS)).select(*CATALOG_COLUMNS)
    # Stored once: matching reads positions, the output every column.
    catalog = materialize(spark, catalog, "user_catalog")
    votes = read_by_header(spark, votes_path, VOTE_COLUMNS)
    votes = votes.select(*[F.col(c).try_cast("bigint" if c in ("dr7objid", "total_votes") else "double").alias(c)
                           for c in VOTE_COLUMNS])
    rows = match_and_label(catalog, votes, ["objid", "ra", "dec"]).select(*LABELLED_COLUMNS)
    return _write_labelled(spark, rows, "labelled_user_catalog")


def reconcile_vote_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's vote row by position beside the one by object id, and whether they agree.

    By position it is the nearest within one arcsecond. By id it is the
    nearest of all vote rows that name the object, however far away: a stale
    id shows as a large `id_sep_arcsec`, as a conflict or as a match that
    only one of the two ways finds. Objects that neither finds have no row.
    """
    photo = _photo(spark, folder).select("objid", "ra", "dec")
    votes = read_table(spark, folder, "zoo_votes").dropDuplicates(["dr7objid"]).select(
        "dr7objid", "objid", "ra", "dec", morph_class(F.col(SMOOTH), F.col(DISK), F.col(SPIRAL), F.col("total_votes")).alias("label"))
    position = nearest_within(photo, votes, ["objid"], "dr7objid", MATCH_RADIUS_ARCSEC, carry=["label"]).select(
        "objid", F.col("dr7objid").alias("position_dr7objid"), F.col("label").alias("position_class"))
    named = votes.select("objid", "dr7objid", "label", F.col("ra").alias("vote_ra"), F.col("dec").alias("vote_dec"))
    separation = separation_deg("ra", "dec", "vote_ra", "vote_dec") * ARCSEC_PER_DEG
    by_id = photo.join(named, "objid").groupBy("objid").agg(
        F.min(F.struct(separation.alias("sep"), "dr7objid", "label")).alias("m")).select(
        "objid", F.col("m.dr7objid").alias("id_dr7objid"), F.col("m.sep").alias("id_sep_arcsec"), F.col("m.label").alias("id_class"))
    status = (F.when(F.col("id_dr7objid").isNull(), "position_only").when(F.col("position_dr7objid").isNull(), "id_only")
              .when(F.col("position_dr7objid") == F.col("id_dr7objid"), "agree").otherwise("conflict"))
    return position.join(by_id, "objid", "full").select(
        "objid", status.alias("status"), "position_dr7objid", "id_dr7objid", "id_sep_arcsec", "position_class", "id_class")


def vote_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """How many matched galaxies each class gets as the vote-fraction threshold changes.

    Every matched row is labelled once for each threshold in a single pass.
    All thresholds and classes have a row, also without members; `pct` is NULL
    when nothing was matched.
    """
    rows = labelled_rows(spark, folder)
    labels = F.array(*[F.struct(F.lit(t).alias("threshold"), morph_class(
        F.col(SMOOTH), F.col(DISK), F.col(SPIRAL), F.col("total_votes_gz2"), t).alias("morph_class")) for t in THRESHOLDS])
    counts = rows.select(F.inline(labels)).groupBy("threshold", "morph_class").agg(F.count("*").alias("n"))
    every = spark.createDataFrame([(t, c) for t in THRESHOLDS for c in sorted([*CLASSES, "Lenticular", UNCERTAIN])],
                                  "threshold double, morph_class string")
    matched = F.sum("n").over(Window.partitionBy("threshold"))
    return every.join(counts, ["threshold", "morph_class"], "left").withColumn("n", F.coalesce("n", F.lit(0))).select(
        "threshold", "morph_class", "n", F.try_divide(100.0 * F.col("n"), matched).alias("pct"))


def repeated_detections(spark: SparkSession, folder: str, radius_arcsec: float = MATCH_RADIUS_ARCSEC) -> DataFrame:
    """Which photometric objects are one galaxy catalogued several times: its smallest objid and number of rows.

    Rows within `radius_arcsec` of each other are linked, and so is whatever a
    chain of links connects. Rows at one position are joined first, so copies
    of a row never make pairs. A row without a finite position is a galaxy of
    its own.
    """
    photo = _photo(spark, folder).select("objid", "ra", "dec")
    finite = (F.abs("ra") < float("inf")) & (F.abs("dec") < float("inf"))
    places = materialize(spark, photo.where(finite).groupBy("ra", "dec").agg(
        F.min("objid").alias("node"), F.count("*").alias("n")), "positions")
    links = pairs_within(left_cells(places, ["node"], ("ra", "dec"), radius_arcsec),
                         right_cells(places, "node", ("ra", "dec"), radius_arcsec), ["node"], radius_arcsec)
    groups = components(links.select(F.col("node").alias("a"), F.col("_rkey").alias("b")))
    galaxies = places.join(groups, "node", "left").withColumn("galaxy_id", F.coalesce("component", "node"))
    sizes = galaxies.groupBy("galaxy_id").agg(F.sum("n").alias("n_detections"))
    found = galaxies.select("ra", "dec", "galaxy_id").join(sizes, "galaxy_id")
    return photo.join(found, ["ra", "dec"], "left").select(
        "objid", F.coalesce("galaxy_id", "objid").alias("galaxy_id"), F.coalesce("n_detections", F.lit(1)).alias("n_detections"))


def labelled_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled catalog stored as Parquet for repeated analysis passes."""
    rows = labelled_rows(spark, folder).where(F.col("morph_class") != UNCERTAIN)
    return materialize(spark, rows, "labelled_catalog_parquet")


def build_labelled_catalog_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Id variant: targets joined to votes on the current object id, labelled.

    Every pair is kept, so repeated vote rows multiply; positions play
    no part and Uncertain pairs are dropped.
    """
    targets = survey_targets(spark, folder).select("objid", "redshift")
    votes = read_table(spark, folder, "zoo_votes").where(F.col("objid").isNotNull()).select(
        "objid", "dr7objid", SMOOTH, DISK, SPIRAL, "total_votes")
    pairs = targets.join(votes, "objid", "inner")
    labelled = pairs.withColumn("morph_class", morph_class(
        F.col(SMOOTH), F.col(DISK), F.col(SPIRAL), F.col("total_votes")))
    return labelled.where(F.col("morph_class") != UNCERTAIN).select("objid", "redshift", "dr7objid", "morph_class")


def headline_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: labelled galaxies, median g - r and median concentration.

    Medians are exact (mean of the two middle values for an even count)
    and computed without gathering a class into one task.
    """
    cat = labelled_catalog(spark, folder).select(
        "morph_class", (F.col("g") - F.col("r")).alias("g_r"), concentration().alias("concentration"))
    counts = cat.groupBy("morph_class").agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(F.struct(F.lit("g_r").alias("q"), F.col("g_r").alias("v")),
                    F.struct(F.lit("concentration").alias("q"), F.col("concentration").alias("v")))
    long = cat.select("morph_class", F.explode(cells).alias("_c")).select(
        "morph_class", F.col("_c.q").alias("quantity"), F.col("_c.v").alias("value"))
    med = exact_quantiles(long, ["morph_class", "quantity"], "value", [0.5]).groupBy("morph_class").agg(
        F.first(F.when(F.col("quantity") == "g_r", F.col("value")), ignorenulls=True).alias("median_g_r"),
        F.first(F.when(F.col("quantity") == "concentration", F.col("value")), ignorenulls=True).alias(
            "median_concentration"))
    return counts.join(med, "morph_class", "left").select("morph_class", "n", "median_g_r", "median_concentration")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage of each class, largest first."""
    counts = labelled_rows(spark, folder).where(F.col("morph_class") != UNCERTAIN).groupBy(
        "morph_class").agg(F.count(F.lit(1)).alias("n"))
    # The aggregated table has one row per class, so an unpartitioned
    # window over it is small.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("morph_class", "n", (F.col("n") * 100.0 / total).alias("pct")).orderBy(
        F.desc("n"), "morph_class")


def colour_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Colour indices and concentration for every object."""
    photo = _photo(spark, folder)
    return with_colours(photo).select("objid", "u_g", "g_r", "r_i", "i_z", "u_r", "concentration")


# Reference SQL (DuckDB dialect) stating what the catalog jobs return, over
# views named after the input tables. Tests compare the jobs with them.

HAVERSINE_DEG = """degrees(2 * asin(least(1.0, sqrt(
    pow(sin(radians({d2} - {d1}) / 2), 2)
    + cos(radians({d1})) * cos(radians({d2})) * pow(sin(radians({r2} - {r1}) / 2), 2)))))"""

SURVEY_TARGETS_SQL = """
SELECT p.objid, p.ra, p.dec, p.u, p.g, p.r, p.i, p.z, p.petroRad_r, p.petroR50_r, p.petroR90_r,
       p.deVAB_r, p.expAB_r, p.lnLDeV_r, p.lnLExp_r, p.lnLStar_r, p.fracDeV_r,
       s.z AS redshift, s.zErr, s.velDisp, s.velDispErr
FROM photo_obj p JOIN spec_obj s ON s.bestobjid = p.objid
WHERE p.clean = 1 AND p.r BETWEEN 14 AND 17.77 AND NOT isnan(p.r)
  AND s.z BETWEEN 0.02 AND 0.25 AND NOT isnan(s.z) AND s.zWarning = 0 AND s.class = 'GALAXY'
"""

SURVEY_TARGETS_FAINT_SQL = """
SELECT p.objid, p.ra, p.dec, p.u, p.g, p.r, p.i, p.z, p.petroRad_r, p.petroR50_r, p.petroR90_r,
       p.deVAB_r, p.expAB_r, p.lnLDeV_r, p.lnLExp_r, p.lnLStar_r, p.fracDeV_r,
       s.z AS redshift, s.zErr, s.velDisp, s.velDispErr
FROM photo_obj p JOIN spec_obj s ON s.bestobjid = p.objid
WHERE p.clean = 1 AND p.r BETWEEN 14 AND 19.5 AND NOT isnan(p.r)
  AND s.z BETWEEN 0.02 AND 0.25 AND NOT isnan(s.z) AND s.zWarning = 0
  AND """ + HAVERSINE_DEG.format(d1="p.dec", d2="-1.0", r1="p.ra", r2="300.0") + """ < 1.0
"""

JOIN_PHOTO_SPEC_SQL = """
SELECT s.specobjid, p.objid, p.run, s.class, s.zWarning, s.z
FROM photo_obj p JOIN spec_obj s ON s.bestobjid = p.objid
"""

CONE_SEARCH_SQL = """
SELECT objid, ra, dec, sep * 60 AS sep_arcmin FROM (
  SELECT objid, ra, dec, """ + HAVERSINE_DEG.format(d1="dec", d2="-1.0", r1="ra", r2="300.0") + """ AS sep
  FROM photo_obj) WHERE sep < 0.5
"""

READ_VOTES_SQL = """
SELECT dr7objid AS gz2_objid,
       CASE WHEN isnan(ra) THEN NULL ELSE ra END AS gz2_ra,
       CASE WHEN isnan(dec) THEN NULL ELSE dec END AS gz2_dec,
       CASE WHEN isnan(t01_smooth_or_features_a01_smooth_fraction) THEN NULL ELSE t01_smooth_or_features_a01_smooth_fraction END AS t01_smooth_or_features_a01_smooth_fraction,
       CASE WHEN isnan(t01_smooth_or_features_a02_features_or_disk_fraction) THEN NULL ELSE t01_smooth_or_features_a02_features_or_disk_fraction END AS t01_smooth_or_features_a02_features_or_disk_fraction,
       CASE WHEN isnan(t01_smooth_or_features_a03_star_or_artifact_fraction) THEN NULL ELSE t01_smooth_or_features_a03_star_or_artifact_fraction END AS t01_smooth_or_features_a03_star_or_artifact_fraction,
       CASE WHEN isnan(t03_bar_a06_bar_fraction) THEN NULL ELSE t03_bar_a06_bar_fraction END AS t03_bar_a06_bar_fraction,
       CASE WHEN isnan(t03_bar_a07_no_bar_fraction) THEN NULL ELSE t03_bar_a07_no_bar_fraction END AS t03_bar_a07_no_bar_fraction,
       CASE WHEN isnan(t04_spiral_a08_spiral_fraction) THEN NULL ELSE t04_spiral_a08_spiral_fraction END AS t04_spiral_a08_spiral_fraction,
       CASE WHEN isnan(t04_spiral_a09_no_spiral_fraction) THEN NULL ELSE t04_spiral_a09_no_spiral_fraction END AS t04_spiral_a09_no_spiral_fraction,
       total_votes AS total_votes_gz2
FROM zoo_votes
"""

VOTE_RULE_SQL = """CASE
    WHEN {votes} < 20 THEN 'Uncertain'
    WHEN {s} >= 0.8 AND {d} >= 0.8 THEN 'Lenticular'
    WHEN {s} >= 0.8 THEN 'Elliptical'
    WHEN {d} >= 0.8 AND {sp} >= 0.8 THEN 'Spiral'
    WHEN {d} >= 0.8 THEN 'Irregular'
    ELSE 'Uncertain' END"""


def _nn(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


VOTE_RULE = VOTE_RULE_SQL.format(
    votes="total_votes", s=_nn("t01_smooth_or_features_a01_smooth_fraction"),
    d=_nn("t01_smooth_or_features_a02_features_or_disk_fraction"), sp=_nn("t04_spiral_a08_spiral_fraction"))

LABEL_VOTES_SQL = f"""
SELECT DISTINCT dr7objid, {VOTE_RULE} AS morph_class FROM zoo_votes
"""

SKY_CROSSMATCH_SQL = """
WITH v AS (SELECT DISTINCT dr7objid, ra, dec FROM zoo_votes),
pairs AS (
  SELECT p.objid, v.dr7objid,
         """ + HAVERSINE_DEG.format(d1="p.dec", d2="v.dec", r1="p.ra", r2="v.ra") + """ * 3600 AS sep_arcsec
  FROM photo_obj p JOIN v ON abs(v.dec - p.dec) < 2.0 / 3600)
SELECT objid, dr7objid, sep_arcsec FROM pairs WHERE sep_arcsec <= 1.0
QUALIFY row_number() OVER (PARTITION BY objid ORDER BY sep_arcsec, dr7objid) = 1
"""

RECONCILE_VOTE_MATCHES_SQL = """
WITH near AS (""" + SKY_CROSSMATCH_SQL + """),
labels AS (""" + LABEL_VOTES_SQL + """),
named AS (
  SELECT p.objid, v.dr7objid, """ + HAVERSINE_DEG.format(d1="p.dec", d2="v.dec", r1="p.ra", r2="v.ra") + """ * 3600 AS sep
  FROM photo_obj p JOIN (SELECT DISTINCT dr7objid, objid, ra, dec FROM zoo_votes) v ON v.objid = p.objid
  QUALIFY row_number() OVER (PARTITION BY p.objid ORDER BY sep, v.dr7objid) = 1)
SELECT objid, CASE WHEN i.dr7objid IS NULL THEN 'position_only' WHEN n.dr7objid IS NULL THEN 'id_only'
                   WHEN n.dr7objid = i.dr7objid THEN 'agree' ELSE 'conflict' END AS status,
       n.dr7objid AS position_dr7objid, i.dr7objid AS id_dr7objid, i.sep AS id_sep_arcsec,
       a.morph_class AS position_class, b.morph_class AS id_class
FROM near n FULL JOIN named i USING (objid)
LEFT JOIN labels a ON a.dr7objid = n.dr7objid LEFT JOIN labels b ON b.dr7objid = i.dr7objid
"""

LABELLED_ROWS_CTE = """
targets AS (""" + SURVEY_TARGETS_SQL + """),
v AS (SELECT DISTINCT * FROM zoo_votes),
pairs AS (
  SELECT t.objid, v.dr7objid,
         """ + HAVERSINE_DEG.format(d1="t.dec", d2="v.dec", r1="t.ra", r2="v.ra") + """ * 3600 AS sep
  FROM (SELECT DISTINCT objid, ra, dec FROM targets) t JOIN v ON abs(v.dec - t.dec) < 2.0 / 3600),
best AS (
  SELECT objid, dr7objid FROM pairs WHERE sep <= 1.0
  QUALIFY row_number() OVER (PARTITION BY objid ORDER BY sep, dr7objid) = 1),
labelled AS (
  SELECT t.*, v.dr7objid AS gz2_objid, v.ra AS gz2_ra, v.dec AS gz2_dec,
         """ + ", ".join(f"{_nn(c)} AS {c}" for c in (
    "t01_smooth_or_features_a01_smooth_fraction", "t01_smooth_or_features_a02_features_or_disk_fraction",
    "t01_smooth_or_features_a03_star_or_artifact_fraction", "t03_bar_a06_bar_fraction",
    "t03_bar_a07_no_bar_fraction", "t04_spiral_a08_spiral_fraction", "t04_spiral_a09_no_spiral_fraction")) + """,
         v.total_votes AS total_votes_gz2, """ + VOTE_RULE.replace("total_votes", "v.total_votes").replace(
    "isnan(t0", "isnan(v.t0").replace("ELSE t0", "ELSE v.t0") + """ AS morph_class
  FROM targets t JOIN best b ON b.objid = t.objid JOIN v ON v.dr7objid = b.dr7objid),
catalog AS (SELECT * FROM labelled WHERE morph_class <> 'Uncertain')
"""

BUILD_LABELLED_CATALOG_SQL = "WITH " + LABELLED_ROWS_CTE + "SELECT * FROM catalog"

BUILD_LABELLED_CATALOG_BY_ID_SQL = f"""
SELECT * FROM (
  SELECT t.objid, t.redshift, v.dr7objid, {VOTE_RULE.replace("total_votes", "v.total_votes")} AS morph_class
  FROM ({SURVEY_TARGETS_SQL}) t JOIN zoo_votes v ON v.objid = t.objid)
WHERE morph_class <> 'Uncertain'
"""

HEADLINE_CLASS_SUMMARY_SQL = "WITH " + LABELLED_ROWS_CTE + """
SELECT morph_class, count(*) AS n,
       quantile_cont(CASE WHEN NOT isnan(g - r) THEN g - r END, 0.5) AS median_g_r,
       quantile_cont(CASE WHEN petroR50_r <> 0 AND NOT isnan(petroR90_r / petroR50_r)
                     THEN petroR90_r / petroR50_r END, 0.5) AS median_concentration
FROM catalog GROUP BY morph_class
"""

CLASS_DISTRIBUTION_SQL = "WITH " + LABELLED_ROWS_CTE + """
SELECT morph_class, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM catalog GROUP BY morph_class ORDER BY n DESC, morph_class
"""

VOTE_THRESHOLD_SWEEP_SQL = "WITH " + LABELLED_ROWS_CTE + ", sweep AS (" + " UNION ALL ".join(
    f"SELECT {t}::DOUBLE AS threshold, {VOTE_RULE.replace('0.8', str(t)).replace('total_votes', 'total_votes_gz2')} AS morph_class FROM labelled"
    for t in THRESHOLDS) + """)
SELECT t.threshold, c.morph_class, count(s.threshold) AS n,
       100.0 * count(s.threshold) / nullif((SELECT count(*) FROM labelled), 0) AS pct
FROM (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS threshold) t
CROSS JOIN (SELECT unnest(['Elliptical', 'Irregular', 'Lenticular', 'Spiral', 'Uncertain']) AS morph_class) c
LEFT JOIN sweep s ON s.threshold = t.threshold AND s.morph_class = c.morph_class GROUP BY ALL
"""

COLOUR_CONCENTRATION_SQL = """
SELECT objid, u - g AS u_g, g - r AS g_r, r - i AS r_i, i - z AS i_z, u - r AS u_r,
       CASE WHEN petroR50_r = 0 THEN NULL ELSE petroR90_r / petroR50_r END AS concentration
FROM (SELECT objid, """ + ", ".join(f"{_nn(c)} AS {c}" for c in (
    "u", "g", "r", "i", "z", "petroR50_r", "petroR90_r")) + """ FROM photo_obj)
"""

LABELLED_MATCHES_SQL = "WITH " + LABELLED_ROWS_CTE + "SELECT objid, redshift, gz2_objid, morph_class FROM catalog"
