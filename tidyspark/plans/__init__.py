"""Jobs over the layoff tables.

* ``layoffs``        – raw and clean schemas and the nine cleaning steps.
* ``audit``          – inspection queries around the cleaning steps.
* ``reports``        – the standard reports over the clean table.
* ``insights``       – further breakdowns, moving totals, rollups, medians.
* ``jobs``           – jobs that publish tables: staging, clean table, KPI
  view, lookup copy, report refreshes, the bucketed incremental feed merge.
* ``feed``           – batch jobs over feed messages.
* ``sketches``       – approximate distinct counts, quantiles and top-k.
* ``entities``       – fuzzy name pairs and alias clusters.
* ``models``         – industry imputation, shutdown risk, monthly forecast.
* ``layoff_queries`` – one entry point per query, taking (spark, data folder).
* ``layoff_sql``     – reference SQL used by the tests.
"""
