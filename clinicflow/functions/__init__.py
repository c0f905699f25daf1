"""Column expressions shared by the operators (all built-in, JVM-side)."""

from clinicflow.functions.columns import *
