"""Load, validate and report on TV advertising airings with Spark."""

__version__ = "0.1.0"
