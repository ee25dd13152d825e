"""Dashboard queries. ``data_dir`` either contains the raw table or is a target with published marts."""
