"""Jobs that write to the data lake: load, collect, build, export and full refresh."""
