"""Business analytics for revenue, categories, customers, sellers and delivery.

Each function takes a :class:`~tallyhouse.warehouse.model.Warehouse` and returns a lazy DataFrame.
Revenue is always the sum of line prices for delivered orders, excluding freight, by purchase date.
"""
