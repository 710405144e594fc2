"""Reports and analyses on the order fact table, each built as a query plan that Spark optimises end to end."""
