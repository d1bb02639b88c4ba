"""DataFrame -> DataFrame steps of the monitoring jobs. They work the same on
batch and streaming DataFrames unless a docstring says otherwise."""
