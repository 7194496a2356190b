-- uses: wide_identity
SELECT transactionid, devicetype, deviceinfo FROM wide_identity
