"""Tessera: a Spark-native cleansing, quality and star-schema warehouse engine.

Raw extracts from a CRM and an ERP system are cleaned into a silver layer,
published as a gold star schema (customer and product dimensions, a sales
fact), checked by data-quality suites and summarised by reports. Everything
runs as DataFrame plans on Spark.
"""

__version__ = "0.1.0"
