"""Public example key of the AES standard (FIPS-197), used only in tests."""

TEST_KEY = bytes.fromhex("000102030405060708090a0b0c0d0e0f")
