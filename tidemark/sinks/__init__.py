"""Writers: partitioned zlib ORC datasets and dated snapshots."""
