"""skysift: galaxy-morphology catalog, image and model jobs on Spark.

The package turns raw survey measurements, volunteer votes, frame and
cutout files and model outputs into labelled catalogs, model-ready
features and images, trained classifiers and their evaluation, all as
DataFrame operators that Spark plans and distributes.

Layout:
  functions/  column expressions (sky geometry, token parsing, hashing)
  sources/    readers, decoders and writers of tables and files
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs that read a folder of tables
  streaming/  incremental versions of the ingest and labelling jobs
"""

__version__ = "0.1.0"
