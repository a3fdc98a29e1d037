"""DataFrame-to-DataFrame transformations and `pyspark.ml` pipeline stages."""
