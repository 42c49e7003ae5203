"""Jobs that incrementally update tables from new Bronze loads, avoiding a full rebuild."""
