"""Job descriptions, their validation and runner, and the account-feed jobs built on the library."""
