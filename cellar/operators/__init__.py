"""Table operators over cell DataFrames: scans, versions, audits, attributes, export."""
