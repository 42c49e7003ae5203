"""Models trained and applied on Spark. Inputs are keyed tables unless documented otherwise.

Predictive models train only on data before a cutoff date and score the data after it, so their
accuracy can be evaluated directly from their output.
"""
