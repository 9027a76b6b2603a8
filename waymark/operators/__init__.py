"""Generic DataFrame operators that Spark does not provide, independent of users, messages and channels."""
