"""Jobs that chain the operators and store each layer, and named reports over a data folder."""
