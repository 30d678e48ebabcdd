"""Jobs and reports: each a function of (spark, base_dir) returning a lazy DataFrame.

``products``, ``sales``, ``customers`` and ``warehouse`` hold the reports of each
source and of the loaded warehouse; ``loads`` the nightly loads and their
change reports; ``sql_rules`` the cleaning rules written as SQL text.
"""
