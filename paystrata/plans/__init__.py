"""Jobs that maintain the lake's tables: Bronze, Silver, the quality gate, Gold and the pipeline that runs all four."""
