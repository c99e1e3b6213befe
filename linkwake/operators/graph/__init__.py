"""Graph algorithms over edges (src, dst) and vertices (id), all BIGINT."""
