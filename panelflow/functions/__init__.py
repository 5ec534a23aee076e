"""Column expressions. Everything here runs in the JVM and starts no job.

Expressions over arrays are written as SQL text, where lambdas are easier to read and a whole
expression reaches the JVM in one call.
"""
