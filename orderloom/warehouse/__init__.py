"""The incremental warehouse: loads event files into an order fact table, with an archive, quarantine and run log."""
