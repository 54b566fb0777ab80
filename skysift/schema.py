"""Column lists, class names and other fixed names shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of the object catalog, in catalog order. `z` is the
# z-band magnitude; the spectroscopic redshift is called `redshift`.
CATALOG_COLUMNS = [
    "objid", "ra", "dec", "u", "g", "r", "i", "z",
    "petroRad_r", "petroR50_r", "petroR90_r", "deVAB_r", "expAB_r",
    "lnLDeV_r", "lnLExp_r", "lnLStar_r", "fracDeV_r",
    "redshift", "zErr", "velDisp", "velDispErr",
]
PHOTO_CATALOG_COLUMNS = CATALOG_COLUMNS[:17]
SPEC_CATALOG_COLUMNS = ["redshift", "zErr", "velDisp", "velDispErr"]

# The seven vote fractions kept from the vote catalog.
VOTE_FRACTIONS = [
    "t01_smooth_or_features_a01_smooth_fraction",
    "t01_smooth_or_features_a02_features_or_disk_fraction",
    "t01_smooth_or_features_a03_star_or_artifact_fraction",
    "t03_bar_a06_bar_fraction",
    "t03_bar_a07_no_bar_fraction",
    "t04_spiral_a08_spiral_fraction",
    "t04_spiral_a09_no_spiral_fraction",
]
SMOOTH, DISK, SPIRAL = VOTE_FRACTIONS[0], VOTE_FRACTIONS[1], VOTE_FRACTIONS[5]

# The labelled catalog: catalog, renamed vote columns, label (33 columns).
LABELLED_COLUMNS = CATALOG_COLUMNS + ["gz2_objid", "gz2_ra", "gz2_dec"] + VOTE_FRACTIONS + [
    "total_votes_gz2", "morph_class"]

# The classes a model predicts, in index order (alphabetical).
CLASSES = ["Elliptical", "Irregular", "Spiral"]
UNCERTAIN = "Uncertain"

# The 15 model features, in the order the models read them.
FEATURES = [
    "u", "g", "r", "i", "z", "u_g", "g_r", "r_i", "i_z",
    "redshift", "velDisp", "concentration", "deVAB_r", "expAB_r", "fracDeV_r",
]

# Numeric photometric columns profiled by the describe and quantile jobs.
PHOTO_DOUBLE_COLUMNS = [
    "ra", "dec", "u", "g", "r", "i", "z", "petroRad_r", "petroR50_r", "petroR90_r",
    "deVAB_r", "expAB_r", "lnLDeV_r", "lnLExp_r", "lnLStar_r", "fracDeV_r",
]

IMAGE_TYPE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.ArrayType(T.FloatType())),
])

WCS_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in (
    "crpix1", "crpix2", "crval1", "crval2", "cd1_1", "cd1_2", "cd2_1", "cd2_2")])


def catalog_schema() -> T.StructType:
    """Typed schema of the 21-column catalog."""
    return T.StructType([T.StructField("objid", T.LongType())] + [
        T.StructField(c, T.DoubleType()) for c in CATALOG_COLUMNS[1:]])


def labelled_schema() -> T.StructType:
    """Typed schema of the 33-column labelled catalog."""
    fields = list(catalog_schema().fields)
    fields += [T.StructField("gz2_objid", T.LongType()), T.StructField("gz2_ra", T.DoubleType()),
               T.StructField("gz2_dec", T.DoubleType())]
    fields += [T.StructField(c, T.DoubleType()) for c in VOTE_FRACTIONS]
    fields += [T.StructField("total_votes_gz2", T.LongType()), T.StructField("morph_class", T.StringType())]
    return T.StructType(fields)
