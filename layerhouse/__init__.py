"""layerhouse: a PySpark library for layered (bronze, silver, gold) warehouses.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleansed into
silver and published as a gold star schema of customers, products and sales.
"""

__version__ = "0.1.0"
