"""Column expressions: JSON field access with exact JSON typing, epoch
conversions, printed labels and deterministic random tags. All are built-in
Spark expressions, so they stay inside whole-stage code generation."""
