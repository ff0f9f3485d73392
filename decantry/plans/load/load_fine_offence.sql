SELECT * FROM offences
