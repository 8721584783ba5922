WITH {{encoded_contacts}}
SELECT * FROM encoded_contacts
