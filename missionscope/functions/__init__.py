"""JVM-side column expressions: link parsing, platform labels, recoding, rounding."""
