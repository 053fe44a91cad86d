"""Table operators of the reserving pipeline, grouped by stage."""
