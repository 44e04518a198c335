"""DataFrame-to-DataFrame operators of the pipeline and the dashboard."""
