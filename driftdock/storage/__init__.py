"""Storage layer. All results are written once as plain files and are never overwritten."""
