"""Jobs that merge score feeds and rank, size, compare and deliver audiences."""
