"""skillgrid: a Spark engine for occupation-rating warehouses."""
