"""The cleaning stage and the warehouse stage, chained from the operators."""
