-- uses: shown_contacts
SELECT supplier_id, supplier_contact1, supplier_contact2 FROM shown_contacts
