"""Column expressions that implement the business rules.

Every step in building a Column is a call into the JVM, so large expressions that a stream uses in
every micro-batch are built once and cached. This is safe because Columns are immutable.
"""
