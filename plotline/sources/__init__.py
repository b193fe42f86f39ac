"""Sources of raw release rows: staged text tables, release CSV files and ZIP archives."""
