"""Supply-chain analyses, implemented as DataFrame transformations."""
