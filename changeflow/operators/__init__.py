"""DataFrame-to-DataFrame operators over change frames, cut points, ordered scans and key-value views."""
