"""Runnable jobs: each binds an operator to the lake tables in a folder.

Every ``run_*`` function takes ``(spark, tables_dir, **params)`` and returns a
DataFrame; parameters default to :mod:`paylake.plans.defaults`. Where a job's
result can be stated in plain SQL, the SQL sits beside it as a constant named
for what it computes; tests compare the two.
"""
