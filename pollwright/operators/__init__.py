"""DataFrame operators for the polling pipeline and the skew-safe primitives they build on."""
