"""DuckDB SQL for the nested subsets of raw review lines."""

SUBSET_LADDER = """
SELECT subset_size, line_no, line
FROM (SELECT *, unnest([1000, 10000, 100000, 1000000]) AS subset_size
      FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS place FROM review_lines))
WHERE place <= subset_size
"""
