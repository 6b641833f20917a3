"""General DataFrame operators. They take column names and know nothing about
wagons or ledgers; the plans compose them under a ``ReportConfig``."""
