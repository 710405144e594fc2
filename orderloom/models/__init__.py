"""Predictive models. Each is trained on orders up to a cutoff, so that it can be backtested against later orders."""
