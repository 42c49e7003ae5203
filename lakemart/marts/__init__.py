"""The eleven published marts, defined as lazy transformations of conformed tables.

No mart filters on order status, and every daily mart is keyed by the order's purchase date.
"""
