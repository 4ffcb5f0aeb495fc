"""End-to-end jobs bound to named input tables.

Each public job function takes ``(spark, data_dir)``: ``data_dir`` is a folder
holding one Parquet file per input table (``order_lines.parquet``,
``media_panel.parquet``, ...). Jobs that write results put them under
:func:`mixcraft.plans.common.output_root`.
"""
