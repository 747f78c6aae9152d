"""Column expressions shared by the jobs (pure ``pyspark.sql.functions``)."""

from topiclens.functions.text import newline_to_space, split_lines, tokens

__all__ = ["newline_to_space", "split_lines", "tokens"]
