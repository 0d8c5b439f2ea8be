"""Models trained with joins and aggregations, so that they scale to any number of rows per user, item or word."""
