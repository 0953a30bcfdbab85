"""strata: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into a typed bronze layer, cleansed and
reconciled into silver, and published as a star schema (two dimensions and a
sales fact) in gold. On top of the star schema sit data-quality checks,
exploratory measures, trend and segmentation analyses and two KPI reports.

Every job is a DataFrame transformation, so Catalyst plans it and the work
scales out with the cluster:

* ``strata.functions``  - Column -> Column cleansing and business rules.
* ``strata.operators``  - DataFrame -> DataFrame building blocks (dedup,
  dense surrogate keys, validity ranges, top-k, size-checked joins).
* ``strata.sources``    - raw extracts (Parquet or CSV) and the warehouse
  catalog the layers are stored in.
* ``strata.plans``      - the bronze, silver and gold jobs, quality checks,
  analyses, reports and the end-to-end pipeline.
* ``strata.streaming``  - Structured Streaming variants of the sales and
  customer loads and of the monthly trend.
"""

__version__ = "0.1.0"
