"""Municipality-level extracts of labour-market and company-registry microdata, on Spark.

Given a selection of municipality codes and optional period bounds, the jobs
discover the periods each source covers, extract the matching rows per
period and batch, enrich registry establishments with company and tax-regime
attributes, report municipalities without rows, write partitioned Parquet
incrementally with a manifest, plan runs before extracting and audit output
trees afterwards.
"""
