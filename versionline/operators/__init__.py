"""History operators: the stages of a Type 2 merge and the helpers they share."""
