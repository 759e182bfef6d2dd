"""Jobs that measure the performance of UTM-tagged campaigns."""
