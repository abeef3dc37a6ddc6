"""The network quality mart, the churn risk mart and the views over them."""
