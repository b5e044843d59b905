"""Operators for building language-model training corpora: language identification, near-copy
and passage removal, benchmark decontamination, privacy, token counts, mixing and sharding."""
