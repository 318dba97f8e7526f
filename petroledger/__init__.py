"""petroledger: invoice-driven fuel retail analytics on Apache Spark.

Electronic invoices (CFDI 3.3 and 4.0 XML) are parsed, de-duplicated and
classified into sale and purchase facts; from the facts the library derives
daily and weekly rollups, a running stock ledger with alerts, volume and price
anomalies, demand forecasts and reporting tables.  Every operator is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session"]
