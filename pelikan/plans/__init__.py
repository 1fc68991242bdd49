"""Jobs composed from the operators: revenue, mobility, tourism, feedback and
data-quality reports.  Each module has DataFrame-level functions and, for
running over a folder of tables, functions of ``(spark, tables_dir)``."""
