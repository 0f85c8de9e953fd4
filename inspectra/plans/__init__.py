"""Jobs that write: insert-only loads, the staged star, the stored risk mart and views, the end-to-end route."""
