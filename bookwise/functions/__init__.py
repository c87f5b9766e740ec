"""Scalar Column expressions; all run JVM-side inside whole-stage codegen."""

from bookwise.functions.scalar import *
