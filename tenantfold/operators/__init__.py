"""DataFrame-to-DataFrame steps. None of them collects table rows to the driver."""
